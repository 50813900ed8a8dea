"""Entity resolution for customers that appear in the CRM under multiple ids."""
