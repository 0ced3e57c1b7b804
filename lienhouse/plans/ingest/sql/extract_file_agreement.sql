SELECT * FROM @file_findings
