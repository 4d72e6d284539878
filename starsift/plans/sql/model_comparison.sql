WITH kinds (model_name, model_title, task) AS (
    VALUES ('logistic_regression', 'Logistic Regression (Binary)', 'Binary Sentiment'),
           ('random_forest', 'Random Forest (Binary)', 'Binary Sentiment'),
           ('naive_bayes', 'Naive Bayes (Multi-class)', 'Multi-class Sentiment'),
           ('rating_prediction', 'Linear Regression (Rating)', 'Rating Prediction')
)
SELECT run_id, model_name, model_title, task,
       CASE model_name WHEN 'naive_bayes' THEN printf('Accuracy: %.4f', accuracy)
                       WHEN 'rating_prediction' THEN printf('RMSE: %.4f', rmse)
                       ELSE printf('AUC: %.4f', auc) END AS primary_metric,
       CASE model_name WHEN 'naive_bayes' THEN printf('F1: %.4f', weighted_f1)
                       WHEN 'rating_prediction' THEN printf('R2: %.4f', r2)
                       ELSE printf('Acc: %.4f / F1: %.4f', accuracy, weighted_f1)
       END AS secondary_metric,
       train_time_sec
FROM $read_manifest JOIN kinds USING (model_name)
