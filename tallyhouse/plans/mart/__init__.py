"""Clean raw transaction documents and customer records into a three-table data mart."""
