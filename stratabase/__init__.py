"""stratabase: CRM and ERP extracts to a checked bronze/silver/gold warehouse on Spark."""
