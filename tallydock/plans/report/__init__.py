"""The weekly film report and warehouse exports."""
