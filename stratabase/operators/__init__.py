"""Reusable DataFrame operators: numbering, versions, sized joins, quality listings."""
