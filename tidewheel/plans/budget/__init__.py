"""Planned sales per store department, by fiscal week and period, and their fixed-width extract."""
