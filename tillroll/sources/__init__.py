"""Reading and writing: landed feeds, warehouse tables, quarantine, reports, JDBC."""
