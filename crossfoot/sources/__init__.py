"""Readers for warehouse tables, databases, and the text files and workbooks on the file share."""
