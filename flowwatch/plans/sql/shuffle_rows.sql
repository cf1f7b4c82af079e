-- The labelled rows as a multiset (the order is random and not compared).
SELECT * FROM flow_training
