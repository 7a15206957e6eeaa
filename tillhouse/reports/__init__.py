"""Standard business reports on sales, products, customers and traffic."""
