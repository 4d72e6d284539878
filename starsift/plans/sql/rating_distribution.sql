SELECT star_rating, count(*) AS review_count FROM reviews WHERE star_rating IS NOT NULL GROUP BY ALL
