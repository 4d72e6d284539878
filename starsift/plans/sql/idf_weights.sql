SELECT bucket,
       count(row_no) AS doc_freq,
       ln((SELECT count(*) + 1 FROM $usable_reviews WHERE split_name = 'train')
          / (count(row_no) + 1)) AS idf
FROM (SELECT range::INT AS bucket FROM range(10000))
LEFT JOIN (SELECT * FROM $bucket_counts WHERE star_rating IS NOT NULL AND split_name = 'train')
    USING (bucket)
GROUP BY bucket
