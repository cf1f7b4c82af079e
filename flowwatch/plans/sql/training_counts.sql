-- Labelled, training and test rows, and the too-small flag.
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE id IS NULL OR id % 5 <> 0) AS train_rows,
       count(*) FILTER (WHERE id % 5 = 0) AS test_rows,
       count(*) < 20 AS small
FROM flow_training
