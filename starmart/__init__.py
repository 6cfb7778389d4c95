"""A PySpark sales data warehouse: ETL, data quality checks, reports and analytics over CRM and ERP extracts."""
