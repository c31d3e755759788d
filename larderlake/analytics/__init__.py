"""Reports on revenue, products, customers and deliveries, built on the silver tables."""
