"""Analyses of the bronze table. Each counts an activity once, using its latest record.

Days, weeks and months are in the athlete's local time. Before a window is applied per athlete, activities are
aggregated to one row per day, week or half hour, so partition size is bounded by the date range, not activity count.
"""
