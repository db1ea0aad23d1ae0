"""Column expressions used by the operators: primitive codecs, Avro, text."""
