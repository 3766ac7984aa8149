"""Jobs that write to the store. Each can be safely interrupted at any point and rerun."""
