"""Daily, monthly and yearly pollution trends."""
