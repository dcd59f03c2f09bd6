"""Reusable column expressions and distributed ordered scans."""
