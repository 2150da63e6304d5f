"""Atomic table publishing: readers see either the complete new version or the previous one."""
