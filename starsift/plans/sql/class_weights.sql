SELECT review_id,
       (star_rating >= 4)::DOUBLE AS label,
       count(*) OVER ()
           / (count(DISTINCT sentiment) OVER () * count(*) OVER (PARTITION BY sentiment)) AS weight
FROM $usable_reviews
WHERE star_rating <> 3 AND split_name = 'train'
