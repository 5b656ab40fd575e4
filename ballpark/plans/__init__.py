"""End-to-end jobs and the reports built from them."""
