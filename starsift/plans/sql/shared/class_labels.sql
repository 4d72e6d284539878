SELECT sentiment, (row_number() OVER (ORDER BY count(*) DESC, sentiment) - 1)::DOUBLE AS label
FROM $usable_reviews
GROUP BY sentiment
