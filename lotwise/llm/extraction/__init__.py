"""Main-text extraction from web pages using a conditional random field over text blocks."""
