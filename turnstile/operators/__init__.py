"""Lazy DataFrame operators of the membership lifecycle."""
