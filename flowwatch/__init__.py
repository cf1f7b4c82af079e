"""flowwatch: network-flow threat classification, storage, reporting and alerting on Spark."""
