"""The pipeline's queries, layer by layer: silver views, gold marts, the star schema,
dashboard queries, incremental tables, quality checks, dead-letter queues,
monitoring and catalog queries."""
