"""End-to-end jobs: staging, silver, gold tables, reports and refreshes."""
