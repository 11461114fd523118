"""Dashboard tables on revenue, cash, customers and products, computed from silver."""
