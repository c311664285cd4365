"""Writers of job results: view rows, cube folders, manifests, spreadsheet-safe CSV."""
