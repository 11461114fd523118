"""Map named queries to the reference SQL that defines their expected results."""

# Approximate and ML outputs, which test_models.py checks for accuracy instead of exact equality.
APPROXIMATE_OUTPUTS = (
    "approx_distinct_buyers",
    "approx_item_total_quantiles",
    "approx_hot_keys",
    "consistent_order_sample",
    "product_recommendations",
    "customer_segments",
    "repeat_purchase_scores",
    "category_demand_forecast",
    "product_category_imputation",
    "order_anomaly_scores",
)
