"""Column expressions for parsing, money, dates and the derived attributes of the retail model."""
