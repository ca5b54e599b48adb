"""Feed sources and sinks: declared schemas, stored tables, partition replacement and the landing zone."""
