"""Writers of the flow stores, the topic and the rollup table."""
