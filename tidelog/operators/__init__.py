"""DataFrame -> DataFrame building blocks over the record envelope."""
