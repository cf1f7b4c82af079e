-- Every labelled row with its split.
SELECT id, CASE WHEN id % 5 = 0 THEN 'test' ELSE 'train' END AS split FROM flow_training
