"""The analyses: one function per job, reading its inputs from the paths it is given."""
