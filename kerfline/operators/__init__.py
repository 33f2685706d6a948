"""Table operators: joins, aggregations and ordered allocations as DataFrame plans."""
