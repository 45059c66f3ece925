"""Business rules for individual order lines."""

VALID_LINE = "(sales > 0 AND quantity >= 1)"
BAD_SALES = "(sales > 0) IS NOT TRUE"
BAD_QUANTITY = "(quantity >= 1) IS NOT TRUE"
REJECTION_REASON = f"CASE WHEN {BAD_SALES} THEN 'bad_sales' WHEN {BAD_QUANTITY} THEN 'bad_quantity' END"

# Discounts are not validated on load, but the list price can only be derived within this range.
PLAUSIBLE_DISCOUNT = "(discount >= 0 AND discount < 1)"
LIST_UNIT_PRICE = "try_divide(double(sales) / quantity, 1 - discount)"

# Upper bounds and labels of the discount bands used in reports. The first match wins.
DISCOUNT_BAND = """
    CASE
        WHEN discount = 0 THEN 'No discount'
        WHEN discount <= 0.15D THEN 'Low (<=15%)'
        WHEN discount <= 0.30D THEN 'Medium (16-30%)'
        ELSE 'High (>30%)'
    END
"""
