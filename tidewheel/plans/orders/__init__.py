"""Transform shop work order sections into tables, nested records and XML documents."""
