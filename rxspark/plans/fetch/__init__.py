"""Parse stored downloads: catalogue pages, practice profiles and zip archives."""
