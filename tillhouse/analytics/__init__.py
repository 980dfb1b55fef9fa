"""Sales reports: dashboard, trends, products, customers, baskets and approximate metrics."""
