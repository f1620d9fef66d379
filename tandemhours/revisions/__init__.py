"""Processing of late, corrected and voided billing entries and their downstream effects."""
