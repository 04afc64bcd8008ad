"""Column expressions: text, addresses, strict parsing, calendar, encodings and geography."""
