"""General-purpose relational operators that stay parallel under heavy key skew."""
