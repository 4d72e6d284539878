-- The display name of each class of the models whose manifest lists their labels.
SELECT run_id, model_name, class_no, upper(name[1]) || lower(name[2:]) AS class_name
FROM (SELECT *, unnest(labels) AS name, unnest(range(len(labels))) AS class_no FROM $model_entries)
