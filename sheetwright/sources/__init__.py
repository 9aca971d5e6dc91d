"""Readers for tables, folders of text files and folders of workbooks."""
