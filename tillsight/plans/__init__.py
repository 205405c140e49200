"""End-to-end runs composed from the operators: the batch pipeline, the report refresh and the query catalog."""
