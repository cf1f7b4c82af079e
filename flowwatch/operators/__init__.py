"""DataFrame operators: routing, rollup and report, alerts, audits, metrics and ranking."""
