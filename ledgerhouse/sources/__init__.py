"""Reading the landed tables and files, writing tables and exports."""
