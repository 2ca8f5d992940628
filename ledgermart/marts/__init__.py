"""The dimensional model: conformed dimensions and the fact tables that share them."""
