"""DataFrame -> DataFrame operators: enrichment, events, quality gates, facts,
metrics and audits. None of them reads or writes storage."""
