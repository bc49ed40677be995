"""Reports on revenue, products, customers and inventory."""
