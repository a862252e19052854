SELECT product, batch, qty, section FROM week_sections
