"""Readers and writers: tables, raw submissions, processed archives, bug feeds and exports."""
