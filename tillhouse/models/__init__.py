"""The twelve models that transform raw order data into a star schema."""
