"""How jobs use the cluster: sessions, scratch tables, size checks and Python tasks."""
