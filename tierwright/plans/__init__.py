"""End-to-end jobs over the order warehouse tables, one function per job."""
