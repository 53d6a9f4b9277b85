"""Column expressions for cleaning raw values, parsing CSV text, rounding and computing distances."""
