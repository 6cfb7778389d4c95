"""Minimal valid test dataset. The second customer, the backdated cost and the last sale arrive in July 2025."""

TINY_EXTRACTS = {
    "erp_categories": [("AB_CD", "Gear", "Ropes", "No")],
    "erp_locations": [(1, "M", "Farland")],
    "crm_customers": [
        (1, "M", "Ana", "Vale", "F", "S", "2020-01-01", "2020-01-01"),
        (2, "A", "Bo", "Pike", "M", "M", "2025-07-02", "2025-07-02"),
    ],
    "crm_products": [
        (1, "AB-CD-1", "Rope", "4.00", "R", "2020-01-01", None, "2020-01-01"),
        (2, "AB-CD-1", "Rope", "6.00", "R", "2024-02-01", None, "2025-07-02"),
    ],
    "crm_sales": [
        (
            order_number,
            customer_key,
            "AB-CD-1",
            order_date,
            order_date,
            order_date,
            1,
            "10.00",
            "10.00",
            order_date,
        )
        for order_number, customer_key, order_date in [
            ("1", "M", "2024-01-10"),
            ("2", "M", "2024-02-10"),
            ("3", "A", "2024-03-10"),
            ("4", "M", "2025-07-10"),
        ]
    ],
}
