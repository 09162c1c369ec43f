"""Targeting audiences and their upload files."""
