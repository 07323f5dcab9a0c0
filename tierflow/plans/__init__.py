"""The retail data flow: bronze → silver → gold → reports, with data-quality checks."""
