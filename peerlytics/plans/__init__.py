"""Lazy query plans over the school tables: derived state, reports, audits, guards and writes."""
