"""WARC records in WACZ-style ZIP archives: stored (ZIP_STORED) WARC members plus a CDXJ index.

``writer`` writes pages to archives, and ``reader`` fetches individual records by byte range.
"""
