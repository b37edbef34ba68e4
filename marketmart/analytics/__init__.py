"""Full-history analytics: returns, trends, risk, news coverage and economic indicators."""
