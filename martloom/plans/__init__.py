"""End-to-end jobs composed from the operators: warehouse load, report and refresh."""
