"""Column functions that convert strings to typed values, keys and calendar fields.

All use only Spark built-ins and are independent of the session's time zone and ANSI mode.
"""
