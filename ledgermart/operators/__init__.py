"""Generic DataFrame operators with no banking-specific logic.

All operators return exact results and keep tasks balanced even under heavy key skew.
"""
