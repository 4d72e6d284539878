-- Saved predictions, with both probabilities where the text is a list of two numbers in [0, 1].
SELECT * EXCLUDE (pair, is_valid),
       CASE WHEN is_valid THEN pair[1] END AS prob_negative,
       CASE WHEN is_valid THEN pair[2] END AS prob_positive
FROM (
    SELECT *,
           try_cast(probability AS DOUBLE[]) AS pair,
           len(pair) = 2 AND pair[1] BETWEEN 0 AND 1 AND pair[2] BETWEEN 0 AND 1 AS is_valid
    FROM saved_predictions
)
